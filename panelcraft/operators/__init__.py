"""DataFrame-in, DataFrame-out operators over the output and labor panels."""
