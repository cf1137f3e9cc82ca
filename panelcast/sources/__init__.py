"""Readers and writers: the factor panel, macro series, columnar files,
forecast sets, importance matrices and the stores runs leave behind."""
