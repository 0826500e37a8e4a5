"""Column expressions for parsing staged text, date arithmetic, binning and measures."""
