"""Reports and analyses over the star schema and the underlying invoice lines."""
