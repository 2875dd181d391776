"""Reading landed files and writing the lake's layers."""
