"""Generic DataFrame operators, independent of any specific report."""
