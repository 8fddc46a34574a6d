"""Generic DataFrame operators for dimensional modelling; they take column
names as arguments and know nothing about particular tables."""
