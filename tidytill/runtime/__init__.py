"""What every job needs of its surroundings: a session, file access and a shared scratch folder."""
