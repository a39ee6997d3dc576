"""Product analytics: feature usage, adoption and their relationship to retention."""
