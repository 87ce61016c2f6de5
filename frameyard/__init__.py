"""frameyard: a Spark-native loader and dimensional warehouse for a photo-gallery media library."""

__version__ = "0.1.0"
