"""Generic DataFrame transformations, parameterized by column name so they work with any register."""
