"""Jobs: each module holds the DataFrame functions of one data domain."""
