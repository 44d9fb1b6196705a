"""Config-driven pipelines: the three layers, layer chaining and the file loader."""
