"""Jobs that write data: staging, warehouse loading and maintenance, and dashboard publishing."""
