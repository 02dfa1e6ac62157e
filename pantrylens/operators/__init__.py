"""DataFrame transformations for cleaning, profiling, decoding, slicing and auditing."""
