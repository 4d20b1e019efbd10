"""Native column expressions: URL parsing, lexical features, label cleaning."""
