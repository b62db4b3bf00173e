"""DataFrame-to-DataFrame operators: typing, hashing, vault loads, report and mart."""
