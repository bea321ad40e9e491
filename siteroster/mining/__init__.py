"""Pattern mining and predictions based on group memberships."""
