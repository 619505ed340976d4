"""Import forms: one wide baseline form per record and eleven repeating forms."""
