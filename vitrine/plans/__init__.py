"""Jobs that read named tables from a folder and compose operators into a result."""
