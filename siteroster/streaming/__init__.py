"""Tables updated incrementally from a stream of captures."""
