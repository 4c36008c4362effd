"""What every job needs from its surroundings: the session, folders, and scratch space shared by all executors."""
