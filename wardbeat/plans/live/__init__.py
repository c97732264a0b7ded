"""Live views of the room topics."""
