"""DataFrame-to-DataFrame steps of the quote pipeline. Extra columns pass through."""
