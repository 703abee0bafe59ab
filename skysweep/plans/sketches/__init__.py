"""Fleet-wide estimates computed from compact, mergeable sketches."""
