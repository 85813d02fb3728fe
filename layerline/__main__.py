import sys

from layerline.cli import main

sys.exit(main())
