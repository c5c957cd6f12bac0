"""DataFrame -> DataFrame analyses over parsed events and bronze tables."""
