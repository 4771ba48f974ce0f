"""Jobs that process zipped historical tick archives."""
