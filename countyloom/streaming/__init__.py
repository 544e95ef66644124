"""Structured Streaming jobs that update tables incrementally as input arrives.

Each stream builder takes streaming DataFrames from any source and returns a `StreamProcessor`,
which can run continuously or process the available input and stop. The `@job` functions do the
latter over a replay of the stored input tables. No stream has a watermark: late rows are never
dropped, and results do not depend on batch size or arrival order.

The cost of a micro-batch depends on the data it affects, not on the full history. Streams that only
track previously seen keys use Spark's keyed state. Where late rows can change a result, the required
state is stored in tables partitioned by key or time and committed together with the output; a batch
reads and rewrites only the affected partitions (see `countyloom.sinks.parts`).
"""
