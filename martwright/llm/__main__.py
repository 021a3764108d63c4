"""Run one corpus job from the command line."""

from martwright.cli import main
from martwright.llm.queries import JOBS

if __name__ == "__main__":
    main(jobs={function.__name__: function for function in JOBS})
