"""The breed catalog pipeline and its reports, composed from the operators."""
