"""File discovery and readers. Every reader adds `file_path`, relative to the landing folder."""
