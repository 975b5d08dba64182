"""DataFrame operators over observations, replies and messages."""
