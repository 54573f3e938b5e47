"""Oil well reserve prediction and drilling region selection."""
