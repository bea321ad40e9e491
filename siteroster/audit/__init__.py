"""Access reviews: effective access, audit findings and change history."""
