"""DataFrame transformations and helpers for cleaning and modelling invoice lines."""
