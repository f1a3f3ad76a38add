"""Models trained on the edit history to help editors maintain the integrity of the hierarchy."""
