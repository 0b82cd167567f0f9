"""Read and write web pages as WARC archives."""
