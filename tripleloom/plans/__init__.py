"""Jobs that write output: the multi-stage import, its validation, and graph exports."""
