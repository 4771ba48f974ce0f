"""Jobs that process fetched daily reports: web pages, JSON responses and text files."""
