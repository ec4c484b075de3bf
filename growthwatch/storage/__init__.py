"""Storage for job outputs, laid out so that an interrupted job can safely be rerun."""
