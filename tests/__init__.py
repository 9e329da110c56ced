"""Library tests based on reference SQL, brute-force implementations, round trips and restarts."""
