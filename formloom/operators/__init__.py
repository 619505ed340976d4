"""DataFrame operators that Spark lacks, or whose built-in versions send a skewed group to a single task."""
