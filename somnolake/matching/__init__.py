"""Entity resolution: find the patient ids that belong to the same person."""
