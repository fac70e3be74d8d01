"""Sources and sinks. Every root is a Hadoop-compatible path or URI, such as s3a://bucket/prefix."""
