"""Column expressions shared by the jobs: date parsing, money checks, JSON codecs, genres and
fixed-length windows. All of them are built-in Spark expressions that stay inside whole-stage
code generation."""
