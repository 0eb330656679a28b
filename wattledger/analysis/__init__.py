"""Energy consumption analysis: profiles, rankings, trends and recommendations."""
