"""Box office and state support analysis of a film licence register."""
