"""Test suite for the library. Requires the ``TEST_DATA_DIR`` environment variable."""
