"""Reading logs and tables, decoding wire formats, and writing outputs."""
