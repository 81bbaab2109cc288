"""Find food mentions in stored texts and improve the vocabularies used for matching."""
