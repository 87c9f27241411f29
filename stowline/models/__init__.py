"""Tables derived from the staged events and organisations."""
