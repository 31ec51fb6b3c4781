"""HTML main text extraction: ``dom`` parses pages, ``features`` featurises nodes and ``extraction`` classifies them."""
