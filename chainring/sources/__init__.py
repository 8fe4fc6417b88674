"""Input tables, file formats and job output storage."""
