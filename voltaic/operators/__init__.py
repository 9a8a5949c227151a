"""DataFrame-to-DataFrame operators.  Column names are parameters, so each
operator composes with ``DataFrame.transform`` on any table."""
