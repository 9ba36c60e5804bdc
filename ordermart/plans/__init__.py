"""Jobs that write to the lake and the warehouse: uploads, loads, transforms and pipeline runs."""
