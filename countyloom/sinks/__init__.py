"""Output sinks: tables with atomic commits, CSV folders and Excel workbooks."""
