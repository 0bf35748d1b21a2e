SELECT * EXCLUDE (requested_at) FROM profile_forms
