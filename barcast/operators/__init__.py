"""DataFrame operators that keep tasks balanced under key skew."""
