"""Entity jobs: each turns source collections and id maps into target tables."""
