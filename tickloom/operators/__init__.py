"""Generic DataFrame operators, independent of any dataset or storage location."""
