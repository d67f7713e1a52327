"""Single-pass approximate aggregations using mergeable, bounded-size sketches."""
