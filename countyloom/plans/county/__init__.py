"""Jobs for the county master and its inputs: county lists, programs and contacts."""
