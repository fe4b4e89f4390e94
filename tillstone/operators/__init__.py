"""Generic DataFrame operators, independent of the retail schema. Keys and columns are passed as parameters."""
