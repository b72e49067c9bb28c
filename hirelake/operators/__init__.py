"""Table operators of the Silver and Gold layers and the analyses built on them."""
