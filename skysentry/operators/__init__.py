"""Jobs as DataFrame functions: filtering, masking, extraction, features,
scoring, blacklist maintenance, monitoring and reports."""
