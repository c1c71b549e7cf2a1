"""End-to-end batch jobs. Each writes tables with fixed names to an output directory."""
