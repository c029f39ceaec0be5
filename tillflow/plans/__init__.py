"""Jobs that write: catalog operations, the warehouse build, partitioned
exports, incremental maintenance, and the shared folder for intermediate
results."""
