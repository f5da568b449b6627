"""Trade price analytics: bars, trends, risk and cross-symbol correlation."""
