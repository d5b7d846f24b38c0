"""Generic DataFrame operations, independent of specific tables or storage paths."""
