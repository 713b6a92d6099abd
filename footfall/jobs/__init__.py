"""End-to-end jobs. Each processes its inputs and writes all results to one output directory."""
